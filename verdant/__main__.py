"""Command line: ``spark-submit -m verdant <job> ...`` or ``python -m verdant <job> ...``.

Jobs:

* ``student-analysis --data DIR --out DIR``: the whole score job over
  ``DIR/student_scores.csv``.
* ``vendor-quantities --data DIR --out DIR``: customer-vendor totals over
  ``DIR/sales_orders.csv`` and ``DIR/product_vendor.csv``.
* ``tree-inventory --trees PATH --out DIR``: the tree listing and count.
* ``word-count --host H --port P --out DIR --checkpoint DIR [--print]``:
  live processing-time word counts from a line socket, appended to a folder,
  or printed as labelled lines (`` -- > (word,count)``) with ``--print``.
* ``capture --host H --port P --table DIR --checkpoint DIR``: stamp each
  line from a line socket with its arrival time and append it to a table.
* ``relay --settings FILE --source NAME --target NAME``: the message relay
  from JSON job settings.
"""

from __future__ import annotations

import argparse
import json

from verdant.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="verdant")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("student-analysis")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p = jobs.add_parser("vendor-quantities")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p = jobs.add_parser("tree-inventory")
    p.add_argument("--trees", required=True)
    p.add_argument("--out", required=True)
    p = jobs.add_parser("word-count")
    p.add_argument("--host", default="localhost")
    p.add_argument("--port", type=int, default=9999)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--print", action="store_true", dest="print_lines")
    p.add_argument("--label", default=" -- ")
    p = jobs.add_parser("capture")
    p.add_argument("--host", default="localhost")
    p.add_argument("--port", type=int, default=9999)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p = jobs.add_parser("relay")
    p.add_argument("--settings", required=True)
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"verdant-{args.job}")
    if args.job == "student-analysis":
        from verdant.plans.scores import student_analysis_from_csv
        student_analysis_from_csv(spark, args.data, args.out)
    elif args.job == "vendor-quantities":
        from pyspark.sql import functions as F
        from verdant.functions.render import tuple_line
        from verdant.plans.sales import vendor_quantities_from_csv_folder
        vendor_quantities_from_csv_folder(spark, args.data).write.parquet(f"{args.out}/totals")
        saved = spark.read.parquet(f"{args.out}/totals")
        saved.select(tuple_line(F.col("customer"), F.col("vendor"), F.col("total_quantity"))
                     .alias("line")).write.text(f"{args.out}/lines")
    elif args.job == "tree-inventory":
        from verdant.plans.trees import tree_inventory_from_csv_folder
        inventory = tree_inventory_from_csv_folder(spark, args.trees)
        inventory.listing.write.parquet(f"{args.out}/listing")
        inventory.count.write.parquet(f"{args.out}/count")
    elif args.job == "word-count":
        from pyspark.sql import functions as F
        from verdant.sources.streams import heartbeat, socket_lines
        from verdant.streaming.wordcount import live_word_counts
        lines = socket_lines(spark, args.host, args.port).select(
            "value", F.lit(None).cast("timestamp").alias("processed_at"))
        beats = heartbeat(spark).select("value", F.col("arrived_at").alias("processed_at"))
        counts = live_word_counts(lines.unionByName(beats))
        if args.print_lines:
            from verdant.plans.words import labelled_window_lines
            writer = (labelled_window_lines(counts, args.label).select("line").writeStream
                      .format("console").option("truncate", "false"))
        else:
            writer = counts.writeStream.format("parquet").option("path", args.out)
        (writer.outputMode("append").option("checkpointLocation", args.checkpoint)
         .trigger(processingTime="2 seconds").start().awaitTermination())
    elif args.job == "capture":
        from verdant.sources.streams import socket_lines
        from verdant.streaming.capture import stamped
        (stamped(socket_lines(spark, args.host, args.port)).writeStream.format("parquet")
         .outputMode("append").option("path", args.table)
         .option("checkpointLocation", args.checkpoint)
         .trigger(processingTime="2 seconds").start().awaitTermination())
    elif args.job == "relay":
        from verdant.streaming.relay import route
        with open(args.settings, encoding="utf-8") as fh:
            settings = json.load(fh)
        route(spark, settings, args.source, args.target).awaitTermination()


if __name__ == "__main__":
    main()
