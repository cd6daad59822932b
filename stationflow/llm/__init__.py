"""Prepare text corpora for training language models: clean, deduplicate, mix and tokenize.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- Words are delimited by ASCII whitespace: space, tab, and line or page breaks.
- Null text is treated as empty. Invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed whole. Task memory scales with the longest text, not with the corpus size.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the text that sorts last.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
