"""pixledger: ingest, validate, deduplicate and catalogue batches of labelled images on Spark.

A landing batch is a folder holding a ``metadata.csv`` manifest (``filename,label``) and an
``images/`` folder. pixledger reconciles manifest rows with the files that arrived, checks labels,
image integrity and size, flags duplicates, stores every needed byte string once under its SHA-256
address and keeps a Parquet catalogue of records, check events, objects and run attempts.

Everything is expressed as DataFrame plans, so one job handles any number of batches.
"""

from pixledger.config import AUDIT, COMPACT, Profile

__all__ = ["AUDIT", "COMPACT", "Profile"]
