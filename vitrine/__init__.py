"""Spark data pipelines for dashboards and chat apps.

``functions``  column expressions
``sources``    readers and writers for tables, CSV, JSON Lines, text files and log archives
``operators``  DataFrame transformations
``models``     pluggable model interfaces and their offline defaults
``plans``      batch jobs and reports over the service's tables
``streaming``  streaming jobs that process those tables incrementally
"""

__version__ = "0.1.0"
