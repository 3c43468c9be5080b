"""Prepare text corpora for language-model training.

The operators take DataFrames with a ``text`` column, or ``url`` and ``html`` for web pages. Unless documented
otherwise, they follow these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Texts are never truncated. Positions are zero-based code point offsets, and end offsets are exclusive.
* Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
* Output columns replace input columns of the same name. All other columns pass through, including nulls.
"""
