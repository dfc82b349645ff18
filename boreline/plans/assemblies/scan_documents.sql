SELECT uid, bha FROM bha_docs
