"""Readers and writers for warehouse tables, text file directory trees and partitioned datasets."""
