"""Building blocks for preparing text corpora: archives, de-duplication, privacy, language,
mixing, token files and packing.  Each module holds one operator; ``jobs`` applies them to the
stored tables."""
