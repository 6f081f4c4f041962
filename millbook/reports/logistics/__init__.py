"""Freight, online order fulfilment and shipment-to-invoice reports."""
