"""Readers and writers: tables, documents, dataset files and image folders."""
