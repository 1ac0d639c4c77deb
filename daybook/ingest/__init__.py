"""Ingestion of delivered CSV files into the detail layer: decoding, validation and loading."""
