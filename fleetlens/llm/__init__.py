"""Operators that prepare text, chats, web pages and vectors as training data."""
