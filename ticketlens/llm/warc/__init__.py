"""Store web pages in WARC archives and index them by URL and time.

``records`` implements the file format, ``archives`` writes and reads directories of WARC files, and ``index`` merges
their sorted captures into one history per URL.
"""
