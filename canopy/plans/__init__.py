"""The reports, audits and analyses, one function per question.

Functions take DataFrames (and parameters) and return DataFrames; nothing
here reads a path.  Where a question has a plain SQL statement of its
answer, the statement sits beside the function as a constant, written for
DuckDB over the same tables, and the tests compare the two.
"""
