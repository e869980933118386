"""The jobs. Each takes a session, a data folder and optional ``Settings``, and returns its result as a DataFrame.

A job reads its tables, composes operators and models, and stores what it is meant to store under
``Settings.output_dir``. Where plain SQL can state a job's result, ``sql/`` holds that statement for the tests.
"""
