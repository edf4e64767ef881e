"""textlens: text analytics and retrieval as Spark DataFrame jobs.

Articles are cleaned and analysed (keywords, summary, sentiment, entities,
readability, snippets) into validated reports; resumes are chunked,
embedded and searched to answer chat questions. See README.md.
"""

__version__ = "0.1.0"
