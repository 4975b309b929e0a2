"""The order-message pipeline on Structured Streaming.

``messages``   parse and validate topic messages into order event documents (batch or stream)
``documents``  topic → JSON Lines documents, each event once; bad messages to a quarantine
``state``      documents → keyed tables: latest status per order, daily revenue of new orders
``history``    analyses over the event history: status transitions, fulfilment times
"""
