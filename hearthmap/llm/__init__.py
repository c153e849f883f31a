"""Text corpus preparation for language model training: extract, filter, deduplicate, encode.

All document operators follow the same contract. They read only the specified id and text columns,
so other columns may have any name. Null text is treated as empty. Ids may be null or duplicated:
every input row produces an output row, and rows with the same id and text produce the same output.
Empty input produces an empty result. Texts are always processed in full.
"""
