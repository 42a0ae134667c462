SELECT accession, cached_text FROM update_text_cache WHERE is_new
