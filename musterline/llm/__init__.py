"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- it reads only the columns it specifies, so other columns may have any name;
- null text is treated as empty, and a null id or source is treated as a regular value;
- texts are never truncated, and each is processed in memory proportional to its length;
- every row is counted, including duplicates; and
- empty input produces an empty result with the usual schema.

A *word* is a sequence of characters other than ASCII spaces, tabs, line breaks and page breaks.
"""
