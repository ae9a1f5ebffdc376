"""Inputs: the facility catalog tables, the software's own files, and text parsers."""
