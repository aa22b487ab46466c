"""Preparing text corpora for language-model training.

Each module holds one operator: URL filters, SimHash near-duplicates, quality
rules, WARC archives, chat formatting, a quality classifier, byte-level BPE,
repeated-passage removal, a toxicity classifier, benchmark decontamination,
embedding whitening, BPE with word ends and an audit of sources.  `queries` applies them to a folder of corpus tables.
Nothing else in the library imports this package.
"""
