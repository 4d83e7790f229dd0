"""Readers and writers: hiring tables, landing lines and files, Avro backups, report records."""
