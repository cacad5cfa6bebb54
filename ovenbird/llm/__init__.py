"""Text corpus preparation for language-model training: scanning, deduplication, mixing, tokenisation and archives.

Unless its docstring says otherwise, every operator handles edge cases the same way:

- Rows with a null id are dropped, because they could not be identified in the output. Every other input row produces
  one output row, so duplicate rows are preserved.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- An operator reads only the columns it specifies. Other columns may have any name, including that of an output column.
"""
