"""Text operators for preparing language-model training data.

Each module holds one operator as a function from DataFrames to DataFrames; ``tables``
applies them to a folder of tables.  Steps that Spark expressions cannot state run in
numpy on Arrow batches, a bounded block of text at a time, so a task's memory does not
depend on the size of its partition.
"""
