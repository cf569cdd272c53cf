"""Reporting marts: airport traffic, frequent flyers and airport pair traffic."""
