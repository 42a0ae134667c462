"""Filing text processing: document selection, cleaning, lexicon sentiment and topic modelling."""
