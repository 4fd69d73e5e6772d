"""omniwh: a Spark-native warehouse and reporting library for multi-channel retail.

Marketplace (lazada, shopee, tiktok) and point-of-sale extracts are loaded into
one star schema; reports, catalogue upkeep and till checkout run as Spark
DataFrame plans over those tables.
"""

__version__ = "0.1.0"
