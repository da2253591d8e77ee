"""Text preprocessing for LLM training: extraction, filtering, deduplication, formatting and tokenization.

Nothing else in the library depends on this subpackage.
"""

from taskloom.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
