"""Preparing a text corpus for language-model training, as Spark jobs over tables of documents, pages and chats."""
