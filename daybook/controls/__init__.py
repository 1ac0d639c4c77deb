"""Controls on the detail layer: data quality checks for issues that would corrupt the marts, and audit reports."""
