"""Load, reconcile and profile conflicting self-declared ethnicity records on Apache Spark."""

__version__ = "0.1.0"
