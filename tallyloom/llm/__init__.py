"""Prepare text for language-model training: cleaning, deduplication, mixing and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless a docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and null ids sort last;
- reports return one row per input row, including duplicates, and drop other input columns;
- filters preserve all input columns, regardless of their names;
- empty input produces an empty result with the usual schema.
"""

from tallyloom.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
