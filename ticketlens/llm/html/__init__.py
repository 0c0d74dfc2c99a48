"""Extract article text from web pages using wrapper induction.

``dom`` parses a page, ``wrapper`` aligns a host's pages to learn their shared template, ``induction`` does the same
in Spark for hosts of any size, and ``extraction`` extracts each page's article from the non-template slots.
"""
