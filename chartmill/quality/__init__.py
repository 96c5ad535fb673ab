"""Data quality: profiling, audits, duplicate patient detection and label harmonization."""
