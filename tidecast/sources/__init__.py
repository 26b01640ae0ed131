"""Readers and writers: Parquet tables, text and CSV files, JDBC and topics."""
