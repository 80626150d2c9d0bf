"""Sales analytics jobs, one module per subject area.

Each ``run_<name>(spark, source)`` function is an end-to-end job: it reads its tables from the
``source`` folder, transforms them, writes any persisted output and returns the result. The
transformation is a separate function in the same module that takes DataFrames and accepts every
threshold as an argument, so other jobs can reuse it.

Amounts and ratios remain exact decimals until a result leaves the library. Transformations are
lazy, except that an aggregate read more than once is first materialised in the shared folder.
"""
