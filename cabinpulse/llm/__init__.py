"""Text corpus preprocessing for language model training.

Operators accept and return DataFrames and follow these conventions unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Each input row produces one output row, including duplicates and rows without an ID. Empty input gives empty output.
- Other columns pass through unchanged. An input column with the same name as an output column is overwritten.
"""
