"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each row is a document, so duplicate rows and duplicate ids each get their own result;
- a null ``doc_id`` sorts last, and ties on id are broken by a hash of the text;
- empty input produces empty output;
- other columns are passed through or ignored, and output columns overwrite those of the same name.
"""

from tidelex.support.workers import register_pickle_by_value

register_pickle_by_value(__name__)
