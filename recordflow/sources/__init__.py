"""Inputs: line tables, raw and legacy-charset text files, and line numbering."""
