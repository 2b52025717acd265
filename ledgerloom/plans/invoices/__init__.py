"""Jobs for invoice file loads, reloads and invoice lines."""
