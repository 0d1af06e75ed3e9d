"""Tests for the training-data operators. All texts, chats and vectors are synthetic."""
