"""Text and image embedding models, and the batch inference jobs that run them."""
