"""The batch jobs, one module per domain; each job is a DataFrame function.

* :mod:`~verdant.plans.sales` -- order lines joined to vendors: customer-vendor
  totals, vendor and customer totals, unmatched products and their near
  matches, top customer per vendor, re-sent orders, date formats, report lines.
* :mod:`~verdant.plans.scores` -- assessment totals, the subject report,
  student and subject means, top scorers and ties, subject spellings,
  duplicate rows, report lines, and the whole score job.
* :mod:`~verdant.plans.trees` -- the tree inventory and counts, trees per
  common name, re-surveyed trees.
* :mod:`~verdant.plans.baskets` -- products ordered on the same day.
* :mod:`~verdant.plans.adjusted` -- student scores corrected for their subjects.
* :mod:`~verdant.plans.neighbours` -- the nearest other tree of every tree.
* :mod:`~verdant.plans.landing` -- strict loads, quarantine, validation and
  fault counts of landed CSV files, and totals from their good lines.
* :mod:`~verdant.plans.words` -- tokens, word counts, arrival windows and
  their statistics, frequent words, distinct-word estimates.
* :mod:`~verdant.plans.relay` -- message payload text, invalid payloads,
  partition statistics, duplicate payloads, key counts.

Every job has a transform of DataFrames and a ``*_job(spark, folder)`` form
that reads the tables of a data folder; ``*_SQL`` constants state the same
result in SQL for checks.
"""
