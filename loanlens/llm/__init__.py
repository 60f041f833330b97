"""Operators that turn raw text, pages, vectors and chats into language-model training data."""
