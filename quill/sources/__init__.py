"""Readers and writers: raw tables, text folders, XML documents, stored state."""
