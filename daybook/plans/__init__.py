"""The daily ETL pipeline, from source files to the form 101 export, and its run monitoring reports."""
