"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

``rules`` matches the standard formats. ``network`` is a character-level BiLSTM-CRF that also detects non-standard
ones. ``training`` fits it on labelled spans, which ``labelling`` generates when no manual annotations are available.
``detection`` applies both the rules and the model to full texts.
"""
