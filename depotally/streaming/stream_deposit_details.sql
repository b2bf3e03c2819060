-- The daily deposit fact built from the deposit and transfer streams equals the batch fact.
{{deposit_details}}
