SELECT DISTINCT accession, pos, clean_text
FROM filing_documents JOIN clean_bodies USING (body)
