"""Readers and writers: topic records, topic sinks, SQL tables and object stores."""
