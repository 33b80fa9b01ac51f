"""Readers and writers: tables, the topic, pages, CSV landing, JDBC, histories."""
