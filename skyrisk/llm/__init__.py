"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. All
operators follow these conventions and document any additional behaviour:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Rows with the same `doc_id` are treated as duplicates of one document.
- Rows with a null `doc_id` cannot be referenced, so they are excluded from reports.
- Extra columns are ignored by reports and preserved by filters, regardless of their names.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""

from skyrisk.session import pickle_module_by_value

pickle_module_by_value(__name__)
