"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. These
conventions apply to all operators, in addition to those in each operator's docstring:

- Null text is treated as an empty string. Texts are never truncated.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result with the normal output schema.
- Added columns overwrite input columns of the same name. All other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Serialise the code with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
