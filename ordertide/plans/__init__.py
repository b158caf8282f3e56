"""Named jobs of the order pipeline.

Each public function takes ``(spark, data_dir)``, reads the landed tables under
``data_dir`` and returns a DataFrame.  Jobs with streaming semantics evaluate
the same run-by-run cutoff rules that the streaming jobs in
:mod:`ordertide.streaming` apply, over whole tables in one batch plan.
"""
