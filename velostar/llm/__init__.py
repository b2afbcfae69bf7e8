"""Jobs that clean, score, deduplicate, mix and encode a text corpus for language-model training."""
