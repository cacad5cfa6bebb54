"""Readers and writers: table snapshots, CSV exports, KPI folders and relational databases."""
