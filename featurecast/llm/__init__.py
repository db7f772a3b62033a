"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
the jobs that apply them to whole tables.  Functions that run inside tasks are
pickled by reference, so executors must be able to import this package (install
it there or pass it with ``--py-files``).
"""
