"""souk: Spark jobs for a chat service with an in-chat marketplace.

The package turns the service's operational tables (users, chats, messages,
listings, categories and seller profiles), its tagged NDJSON record log and
its log of write requests into reporting marts, browse pages, validated
writes and integrity reports, all as DataFrame plans.
"""
