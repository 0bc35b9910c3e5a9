"""Readers and writers for frame labels, COCO tables, detector output and image stores."""
