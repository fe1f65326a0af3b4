"""Training-data operators over documents, web pages and embeddings."""
