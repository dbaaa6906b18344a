"""The command line runs the data-folder jobs end to end."""

from __future__ import annotations

import os

from verdant.__main__ import main


def test_student_analysis_and_vendor_quantities(spark, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    # made-up rows for the test, with a header, a tie and a case variant
    with open(os.path.join(data, "student_scores.csv"), "w") as fh:
        fh.write("Name,Course,Class,Test\nAda,Physics,0.5,2.5\nBen,Physics,1.0,2.0\n"
                 "Cy,PHYSICS,0.25,1.0\nAda,Art,0.5,1.0\nAda,Art,0.5,1.0\nBen,Art,0.75,1.25\n")
    with open(os.path.join(data, "sales_orders.csv"), "w") as fh:
        fh.write('id,customer,product,date,quantity,rate,tags\n1,North,Pen,2024/01/02,30000,1.5,"Bulk:Rush"\n'
                 '2,North,Ink,2024/01/03,30000,2.5,""\n3,South,pen,2024/01/04,7,1.5,Rush\n'
                 '40000,South,Pad,2024/01/05,2,4.0,\n')
    with open(os.path.join(data, "product_vendor.csv"), "w") as fh:
        fh.write("product,vendor\nPen,Quill\nInk,Quill\nPad,Leaf\nPad,Reed\nClip,Wire")
    out = os.path.join(scratch, "scores")
    main(["student-analysis", "--data", data, "--out", out])
    top = {tuple(r) for r in spark.read.parquet(f"{out}/top_scorers").collect()}
    assert top == {("Ada", "Physics", 3.0), ("Cy", "PHYSICS", 1.25), ("Ben", "Art", 2.0)}
    lines = {r.value for r in spark.read.text(f"{out}/subject_report_lines").collect()}
    assert lines == {" ---> Ada scored 3.0 ", " ---> Ben scored 3.0 ", " ---> Cy scored 1.25 "}
    sales_out = os.path.join(scratch, "sales")
    main(["vendor-quantities", "--data", data, "--out", sales_out])
    got = {r.value for r in spark.read.text(f"{sales_out}/lines").collect()}
    assert got == {"(North,Quill,60000)", "(South,Leaf,2)", "(South,Reed,2)"}
