"""martflow: retail, game-analytics and text jobs written as Spark DataFrame plans.

Operators (``martflow.operators``) take DataFrames and return DataFrames; sources
(``martflow.sources``) read Parquet tables and delimited text and write key/value
reports; plans (``martflow.plans``) wire them into whole jobs, one runnable function
per query in ``martflow.plans.jobs``; ``martflow.streaming`` holds the Structured
Streaming jobs and ``martflow.models`` the MLlib models.  ``python -m martflow`` and
``python -m martflow.streaming`` run jobs from a shell.
"""

__version__ = "0.1.0"
