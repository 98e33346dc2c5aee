"""Text preprocessing for language-model training: cleaning, scoring, deduplication and mixing."""
