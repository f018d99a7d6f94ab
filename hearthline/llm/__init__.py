"""Text preprocessing for language model training: extraction, filtering, deduplication, packing.

The rest of the package does not depend on this subpackage.
"""

from hearthline.operators.workers import register_pickle_by_value

# Register the whole package because executor tasks also use modules outside this subpackage.
register_pickle_by_value("hearthline")
