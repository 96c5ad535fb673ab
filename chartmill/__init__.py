"""Load HL7 FHIR R4 clinical records into a Parquet warehouse and report on them, with PySpark."""

__version__ = "0.1.0"
