"""Text operators for preparing language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables.

``html_text``   main text of web pages          ``url_filter``  URL rules and spam hosts
``chat``        chat records to training text   ``packing``     documents into sequences
``bpe``         byte-pair encoding              ``quality``     adaptive quality rules
``simhash``     near-duplicate documents        ``spotsigs``    document fingerprints
``toxicity``    toxic sentences and documents   ``licenses``    licence notices
``repeats``     repeated passages               ``whitening``   whitened embeddings
``hard_negatives``  hard negatives
"""
