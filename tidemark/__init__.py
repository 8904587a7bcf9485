"""tidemark: Spark-native jobs for text corpora, access logs, property sales,
wide-column tables and message-topic streams.

Every job is a composition of DataFrame / Structured Streaming operators; the
package adds no planner, parser or storage engine of its own.
"""

__version__ = "0.1.0"
