"""txnflow: Spark jobs for bank-transaction streams carried as framed Avro messages.

Subpackages: ``functions`` (Avro codec, payload and file helpers), ``sources``
(table readers, topic logs, generator), ``operators`` (DataFrame building
blocks), ``streaming`` (backup and feature jobs) and ``plans`` (ready-made
queries taking a session and a table folder).
"""
