"""Table storage analysis: sizes, codecs, row group pruning and layout recommendations."""
