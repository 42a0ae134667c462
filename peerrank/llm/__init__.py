"""Operators that turn a raw text corpus into training data for language models.

Each document is a row with an integer `doc_id` and a `text` column; null text is treated as empty.
An operator either returns its own output columns and ignores extra input columns, or keeps, drops
or duplicates entire rows. Extra columns therefore never cause name collisions.
"""

import sys

from peerrank.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
