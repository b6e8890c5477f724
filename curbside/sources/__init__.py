"""Readers and writers: tables, citation CSV files, topics and watched folders."""
